"""Jobs over ``trade_messages``, a topic of JSON trades consumed in numbered batches."""
