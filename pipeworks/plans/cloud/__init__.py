"""Jobs over ``cloud_messages``, which holds two topics of JSON messages: host start events and user logins."""
