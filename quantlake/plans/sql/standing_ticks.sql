-- Ticks of all batches but those stamped from 10 to 12 February 2024.
SELECT * FROM main.ticks
WHERE NOT coalesce(regexp_extract(batch_file, '\d{8}T\d{6}Z') BETWEEN '20240210T000000Z' AND '20240212T235959Z', false)
