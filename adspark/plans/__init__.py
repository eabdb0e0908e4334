"""Table specs and the jobs built from them: loads, reports and analyses."""
