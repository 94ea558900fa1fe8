WITH ${topic_mentions}
${select_windows}
