SELECT * EXCLUDE (endpoint) FROM ${enriched_sightings} WHERE endpoint = 'arrivi'
