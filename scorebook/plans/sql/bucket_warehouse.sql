-- uses: publish_to_database
SELECT * EXCLUDE (error) FROM publish_to_database
