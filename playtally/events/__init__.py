"""Transform the nested export into the flattened, enriched and labelled events that every summary reads."""
