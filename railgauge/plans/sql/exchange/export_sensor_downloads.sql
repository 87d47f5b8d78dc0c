SELECT * FROM sensor_feed
