"""Jobs over a folder of landed feeds: reports, quality checks, layer loads and their expected results."""
