"""Daily health checks: check definitions, the job that runs them, reports and history."""
