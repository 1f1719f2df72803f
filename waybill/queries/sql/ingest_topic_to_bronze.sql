SELECT origin AS partition_no, position AS msg_offset, event_id, event_type, timestamp, supplier, sku, qty,
       order_id, expected_delivery, old_delivery, new_delivery, threshold, ingest_date
FROM {{messages}}
WHERE reason IS NULL
