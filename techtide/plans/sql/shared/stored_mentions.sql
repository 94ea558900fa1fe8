-- The mentions in the stored events.
${mentions_of(event_records)}
