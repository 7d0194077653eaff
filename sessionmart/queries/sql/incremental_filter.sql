WITH target AS (SELECT max(_loaded_at) AS mark FROM raw_recordings_until_20260601)
SELECT *, (_loaded_at > (SELECT mark FROM target)) IS NOT FALSE AS past_mark
FROM raw_recordings
WHERE (_loaded_at >= (SELECT mark FROM target) - INTERVAL 24 HOUR) IS NOT FALSE
