-- The mentions in the topic.
${topic_events},
${mentions_of(topic_events)}
