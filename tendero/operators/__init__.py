"""DataFrame-to-DataFrame operators of the clean layer and the reports."""
