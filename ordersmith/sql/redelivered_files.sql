SELECT source_file, min(received_at) AS received_at, count(*)::BIGINT AS records, max(copies)::BIGINT AS copies
FROM (SELECT source_file, line_no, min(received_at) AS received_at, count(*) AS copies
      FROM raw_orders GROUP BY source_file, line_no)
GROUP BY source_file
HAVING max(copies) > 1
