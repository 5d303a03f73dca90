"""DataFrame-in, DataFrame-out operators over the email, mailbox and label tables."""
