-- The readings that landed within 48 hours after their time.
SELECT * FROM ${timed_readings instant}
WHERE landed_at BETWEEN instant AND instant + INTERVAL 48 HOUR
