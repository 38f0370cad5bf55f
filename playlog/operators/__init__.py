"""DataFrame-to-DataFrame operators: songs, sessions, rankings, calendar,
quality, approximate answers, the transition graph and recommendations."""
