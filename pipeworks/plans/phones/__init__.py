"""Jobs over ``phone_events``, which holds two device feeds: user actions and health reports."""
