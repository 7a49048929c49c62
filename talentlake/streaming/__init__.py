"""The event stream: normalising and publishing polled events, parsing the
topic, stateful running counts and sinks that stay correct across restarts."""
