SELECT * FROM {publish_marts}
