SELECT * EXCLUDE (is_late) FROM ${train_daily_delay} WHERE is_late
