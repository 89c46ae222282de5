"""Sources: declared-schema table readers and CSV feed parsing."""

from urlsift.sources.tables import (SCHEMAS, detector_scores, feed_lines, incoming_urls,
                                    labelled_urls, read_table, token_docs)

__all__ = ["SCHEMAS", "read_table", "labelled_urls", "detector_scores", "feed_lines",
           "token_docs", "incoming_urls"]
