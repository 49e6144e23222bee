"""End-to-end jobs: each takes a session and a table folder, reads what it needs with the
declared schema, runs its operator and writes whatever the job must persist."""
