"""Named jobs: each builds its inputs from the raw tables and runs the operators."""
