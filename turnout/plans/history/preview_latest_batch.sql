SELECT * FROM cleaned_history
WHERE batch_no = (SELECT max(batch_no) FROM cleaned_history)
ORDER BY entry_id
LIMIT 5
