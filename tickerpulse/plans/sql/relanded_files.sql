-- Landing files that arrived more than once.
SELECT folder, file_name, count(*) AS arrivals, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM landing_files GROUP BY folder, file_name HAVING count(*) >= 2
