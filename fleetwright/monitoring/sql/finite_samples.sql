-- The database scraper's distinct samples that hold a finite number.
SELECT DISTINCT * FROM metric_samples WHERE scrape_job = 'db' AND isfinite(metric_value)
