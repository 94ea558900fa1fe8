-- Whether a feed event has an id and a wanted type.
(coalesce(id, '') <> ''
        AND coalesce(type, '') IN ('PushEvent', 'CreateEvent', 'PullRequestEvent', 'WatchEvent'))
