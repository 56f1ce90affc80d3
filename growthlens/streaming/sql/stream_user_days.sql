-- stream_user_days: after all events have arrived, the user-day table.
SELECT * FROM user_days
