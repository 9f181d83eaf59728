"""Jobs over ``appliance_readings``: temperatures from CSV uploads, with no key and with dates as raw text."""
