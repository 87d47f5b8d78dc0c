SELECT * EXCLUDE (turn) FROM ${regional_sightings} WHERE endpoint = 'arrivi'
