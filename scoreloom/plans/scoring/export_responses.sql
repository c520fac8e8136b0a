-- uses: champion_responses
SELECT * EXCLUDE (origin) FROM champion_responses WHERE origin = 'request'
