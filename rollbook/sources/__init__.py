"""Reading, validating and writing the student-records relations."""
