"""Update results incrementally as reviews arrive, using Structured Streaming or named batch loads."""
