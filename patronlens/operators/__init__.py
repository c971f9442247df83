"""DataFrame-to-DataFrame operators of the review, log, purchase and warehouse jobs."""
