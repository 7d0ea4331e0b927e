"""End-to-end plans: silver builds, checks, analytic views, report pages and jobs."""
