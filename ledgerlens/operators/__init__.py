"""DataFrame-to-DataFrame building blocks: cleaning, checks, reports, views, segments,
insights, trends and quality reports."""
