"""Query plans: builds, loads, views, reports and audits over the landed inputs."""
