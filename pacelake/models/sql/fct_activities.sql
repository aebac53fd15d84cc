-- uses: run_facts
SELECT *, (SELECT raw_gear.name FROM raw_gear WHERE raw_gear.gear_id = run_facts.gear_id) AS gear_name
FROM run_facts
