SELECT entry_id, appointment_id, $appointment_bucket AS split_bucket,
    CASE WHEN split_bucket >= 80 THEN 'test' ELSE 'train' END AS split_name
FROM cleaned_history
