-- uses: delivered_samples
SELECT * EXCLUDE (velocity, latlng, fetched_at, supplied) FROM delivered_samples
