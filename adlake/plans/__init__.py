"""Query plans: silver cleaning, gold reports, analytics, jobs and models."""
