-- Usable CPU samples.
SELECT * FROM {{finite_samples}} WHERE metric = 'sys_cpu_combined_percent_normalized'
