-- Bronze rows with their four times read as instants, and the length of a delay.
SELECT * EXCLUDE (times),
       times[1] AS happened_at, times[2] AS expected_at, times[3] AS old_at, times[4] AS new_at,
       (epoch_us(times[4]) - epoch_us(times[3])) // 86400000000 AS delay_days
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                                       || '(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))')
             THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END
        FOR t IN [timestamp, expected_delivery, old_delivery, new_delivery]] AS times
    FROM bronze_events
)
