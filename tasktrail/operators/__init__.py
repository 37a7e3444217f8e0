"""DataFrame -> DataFrame building blocks of the crawl, ingest and search jobs."""
