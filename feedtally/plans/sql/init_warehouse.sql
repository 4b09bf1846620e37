SELECT *, false AS added FROM {edited_labels}
UNION ALL
SELECT *, true FROM {standard_labels} ANTI JOIN {edited_labels} USING (dimension, code)
