-- uses: label_scores
SELECT model_label, field_name,
    count(label_no) AS label_rows,
    count(*) FILTER (is_match) AS matches,
    matches / nullif(label_rows, 0) AS accuracy,
    count(*) FILTER (is_filled) AS filled_rows,
    matches / nullif(filled_rows, 0) AS filled_accuracy
FROM label_scores
GROUP BY model_label, field_name
