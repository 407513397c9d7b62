-- uses: label_scores
SELECT one.model_label[7:] AS first_model, other.model_label[7:] AS second_model, one.field_name,
    count(one.label_no) FILTER (one.is_match AND other.is_match) AS both_match,
    count(one.label_no) FILTER (one.is_match AND NOT other.is_match) AS only_first,
    count(one.label_no) FILTER (other.is_match AND NOT one.is_match) AS only_second,
    count(one.label_no) FILTER (NOT one.is_match AND NOT other.is_match) AS neither,
    (only_first - only_second) ** 2 / nullif(only_first + only_second, 0) AS mcnemar
FROM label_scores AS one
JOIN label_scores AS other ON one.field_name = other.field_name AND one.label_no IS NOT DISTINCT FROM other.label_no
WHERE one.model_label <> 'ledger' AND one.model_label < other.model_label
GROUP BY first_model, second_model, one.field_name
