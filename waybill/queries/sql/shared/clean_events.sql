-- The Silver rows whose time is valid.
SELECT * FROM {{silver}} WHERE timestamp IS NOT NULL
