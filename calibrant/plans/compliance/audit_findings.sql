-- uses: rule_outcomes
SELECT pdf_filename, rule_name, order_id, outcome FROM rule_outcomes WHERE outcome <> 'pass'
