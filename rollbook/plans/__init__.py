"""Report steps: cohort, people, contact details, programs and the report."""
