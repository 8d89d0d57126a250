SELECT source_file, min(received_at) AS received_at, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE reason = 'kept')::BIGINT AS kept,
    count(*) FILTER (WHERE reason = 'duplicate_id')::BIGINT AS duplicates,
    count(*) FILTER (WHERE reason NOT IN ('kept', 'duplicate_id'))::BIGINT AS rejected
FROM ({{_labelled_records}})
GROUP BY source_file
