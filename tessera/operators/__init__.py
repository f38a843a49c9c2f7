"""DataFrame-to-DataFrame operators for text statistics, page-view reports and cell tables."""
