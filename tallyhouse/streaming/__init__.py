"""Tables maintained incrementally with Structured Streaming.

Statements can arrive months late and must still be processed, so no watermark can bound the state.
The stored tables therefore serve as the state: each micro-batch is merged into them under its batch
ID, using the same transformations as the batch jobs.
"""
