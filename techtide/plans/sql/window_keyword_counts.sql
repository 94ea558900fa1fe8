WITH ${stored_mentions}
${select_windows}
