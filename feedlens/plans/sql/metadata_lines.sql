SELECT feed, line FROM content_meta
