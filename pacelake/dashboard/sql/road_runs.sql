-- uses: run_facts
SELECT * FROM run_facts WHERE sport_type = 'Run'
