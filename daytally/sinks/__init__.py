"""Writers for JSON and CSV files, and publishers for SQS, AMQP and MQTT."""
