SELECT facts.*, label FROM {event_facts} AS facts JOIN dim_content_type ON code = content_type
