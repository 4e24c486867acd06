"""Job applicants: cleaning, imputation and a ranked shortlist."""
