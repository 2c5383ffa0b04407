"""Jobs: each public function takes (spark, base folder) and returns the
result DataFrame, reading the raw tables it needs from that folder."""
