"""The platform's queries, checks and command jobs as DataFrame-to-DataFrame functions."""
