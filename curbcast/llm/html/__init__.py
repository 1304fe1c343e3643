"""Main content extraction from web pages using a conditional random field (CRF) over the DOM tree."""
