-- Train/test assignment of every record for the 0.5, 0.7 and 0.6 splits, seed 11
WITH u AS (SELECT row_id, CAST(('0x' || substr(md5('11:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM bank_records)
SELECT f.fraction, u.row_id, u.u, CASE WHEN u.u < f.fraction THEN 'train' ELSE 'test' END AS split
FROM u CROSS JOIN (VALUES (0.5::DOUBLE), (0.7::DOUBLE), (0.6::DOUBLE)) AS f(fraction)
