-- uses: fct_audit
SELECT * FROM fct_audit
