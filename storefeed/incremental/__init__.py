"""Tables that are updated incrementally, without reprocessing earlier loads."""
