"""Jobs matching adverts to customers and declarations by phone. Outputs contain no names or plaintext phone numbers."""
