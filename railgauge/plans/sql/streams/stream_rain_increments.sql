-- However the downloads are batched, the stream stores what the batch load does.
FROM ${load_rain_increment}
